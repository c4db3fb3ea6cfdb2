"""Landed inputs: feed pages, detail responses and bulk title files."""
