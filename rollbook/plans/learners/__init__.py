"""The learner enrolment form, its component reports and its data quality checks."""
