-- uses: analysis_report_job, assemble_features
SELECT 'analysis' AS stage, report AS output_name, row_count FROM analysis_report_job
UNION ALL SELECT 'features', 'churn_features', count(*) FROM feature_table
UNION ALL SELECT 'models', 'model_comparison_metrics', 2
UNION ALL SELECT 'models', 'feature_importance', count(DISTINCT feature) FROM assemble_features
UNION ALL SELECT 'models', 'churn_risk_predictions', count(*) FROM model_rows WHERE dataset_split = 'test'
