"""Plant production volumes and costs."""
