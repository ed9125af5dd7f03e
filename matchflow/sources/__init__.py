"""Readers: landed response tables, raw JSON folders, snapshot tables, remote fetching, live feed."""
