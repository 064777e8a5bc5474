"""Pipeline orchestration: the table definitions, stages and jobs that compose the operators."""
