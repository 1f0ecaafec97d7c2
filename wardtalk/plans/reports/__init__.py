"""Reports on entities, drugs, sentiment, authors, influencers, links and the lexicons."""
