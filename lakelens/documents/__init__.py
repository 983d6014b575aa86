"""Document preparation for search: assembling, normalising, chunking and embedding tracker text."""
