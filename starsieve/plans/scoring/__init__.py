"""Apply saved models to new, unseen and rejected rows."""
