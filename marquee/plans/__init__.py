"""Silver tables, jobs and analytic queries over the film catalog."""
