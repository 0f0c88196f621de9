"""Readers and writers: landed tables, feed pages, catalogs and the audit store."""
