"""Named jobs over a folder of captured tables.

Every job is a function of (spark, base_dir) returning a DataFrame; base_dir
holds one Parquet table per name (raw_messages, tx_messages, tx_markers,
send_log, devices, sites, maintenance_log).
"""
