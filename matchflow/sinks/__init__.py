"""Writers: raw landing, date-partitioned snapshot tables, replicated writes, search index."""
