"""Validate stored alerts and quarantine those that are unfit for reporting."""

from pyspark.sql import DataFrame

from tacticmap.operators.audits import rule_counts, with_rule_violations


def audit_alerts(alerts: DataFrame, output_dir: str) -> DataFrame:
    """Write every row with its ``broken_rules`` and return counts per organisation and rule.

    Writes ``verdict=passed`` and ``verdict=quarantined`` in one pass to a new ``output_dir``.
    """
    audited = with_rule_violations(alerts)
    verdict_sql = "if(size(broken_rules) = 0, 'passed', 'quarantined') AS verdict"
    audited.selectExpr("*", verdict_sql).write.partitionBy("verdict").parquet(
        output_dir
    )
    return rule_counts(
        alerts.sparkSession.read.schema(audited.schema).parquet(output_dir)
    )
