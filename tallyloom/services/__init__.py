"""Professional services: time entries, their star schema and project risk."""
