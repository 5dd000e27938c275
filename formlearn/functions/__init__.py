"""Column expressions. Nothing here runs a job, and everything works on streams too."""
