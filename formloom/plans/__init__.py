"""Plans: multi-step jobs that read documents and update a warehouse."""
