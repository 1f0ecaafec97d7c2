"""Daily CSV hand-off jobs: file loading and auditing, entity extraction, sentiment and exports."""
