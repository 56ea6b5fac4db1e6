"""Table scans and sinks, mail and workbook ingestion."""
