"""The shop's data model and its initial and incremental load pipelines."""
