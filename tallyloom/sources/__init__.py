"""Readers: tables, text lines grouped into files, JSON documents, blobs and headed CSV."""
