SELECT * FROM ({build_summary_tables})
