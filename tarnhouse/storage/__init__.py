"""URI-based access to data lake folders, objects and datasets."""
