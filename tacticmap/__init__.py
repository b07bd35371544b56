"""ATT&CK coverage analytics for endpoint-security alerts, on Apache Spark."""

__version__ = "0.1.0"
