WITH build_summary_tables AS ({build_summary_tables})
SELECT project_count, total_budget FROM build_summary_tables WHERE summary = 'total'
