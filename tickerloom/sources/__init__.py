"""Table storage and readers for raw documents and files."""
