SELECT * FROM {publish_views} UNION ALL SELECT * FROM {publish_tables}
