"""Writers: archives, serving tables and document exports."""
