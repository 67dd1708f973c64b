SELECT *, ingested_at::DATE AS ingest_date FROM {celsius_readings}
