"""End-to-end jobs that chain operators, write outputs and report run metrics."""
