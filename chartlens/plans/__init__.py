"""Batch jobs that connect operators to inputs, materialized stages and published outputs."""
