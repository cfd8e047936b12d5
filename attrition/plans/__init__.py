"""End-to-end flows: cohorts, training, scoring and the parameterised jobs."""
