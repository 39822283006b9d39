"""Readers and writers: raw tables, event records, media documents, archives and stores."""
