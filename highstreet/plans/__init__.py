"""End-to-end batch jobs that read an export, run the operators and publish the results."""
