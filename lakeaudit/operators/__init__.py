"""Lazy DataFrame operators: records, schemas, inventories, descriptions,
job-log and audit analyses, and data profiles."""
