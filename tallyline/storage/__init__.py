"""Storage for intermediate results and job state on the shared file system."""
