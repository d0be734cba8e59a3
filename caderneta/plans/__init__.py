"""Entry points for restartable multi-stage pipelines."""
