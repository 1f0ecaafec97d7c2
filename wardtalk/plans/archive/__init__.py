"""Post archive jobs: selection, cleaning, annotation, backfill and retagging."""
