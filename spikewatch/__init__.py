"""Month-to-date spike detection, warehouse tables and stakeholder reports on Apache Spark."""

from spikewatch.operators.monitor import mtd_analysis, mtd_analysis_of_facts
from spikewatch.settings import MonitorSettings

__all__ = ["MonitorSettings", "mtd_analysis", "mtd_analysis_of_facts"]
