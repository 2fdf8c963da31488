"""Sources: reading delivery files, lake tables and document collections."""
