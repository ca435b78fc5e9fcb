"""Reports on enrolments over time: rolls, registers, outcomes and enrolment structure."""
