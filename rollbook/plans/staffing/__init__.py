"""Reports on teachers, class assignments, workload and cover requirements."""
