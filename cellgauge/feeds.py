"""Definitions of the four feeds: landing folders, message fields, and target topics and indices."""

from dataclasses import dataclass

# Maps counter record columns to their field names in staged files and messages.
RECORD_FIELDS = {
    "meas_info_id": "measInfoId",
    "job_id": "jobId",
    "gran_period": "granPeriod",
    "begin_time": "beginTime",
    "end_time": "endTime",
    "meas_obj_ldn": "measObjLdn",
    "node_id": "nodeid",
    "local_dn": "localDn",
    "kpi_id": "kpiId",
    "kpi_name": "kpiName",
    "kpi_value": "kpiValue",
}
SENDER_COLUMNS = ("node_id", "local_dn")
STAGED_FOLDER_TEMPLATE = "%s_json"


@dataclass(frozen=True)
class Feed:
    """Configuration for ingesting one type of source file and routing it to an index."""

    name: str
    folder: str
    suffix: str
    topic: str
    index: str
    time_field: str = "beginTime"
    sender: str | None = None
    publishes_sender: bool = True
    packed: bool = False
    whole_values: bool = False

    @property
    def table(self) -> str:
        """The name of this feed's deliveries table."""
        return f"{self.folder}_files"

    @property
    def staged_folder(self) -> str:
        """The folder where this feed's records are staged as JSON files."""
        return STAGED_FOLDER_TEMPLATE % self.name

    @property
    def message_fields(self) -> dict[str, str]:
        """The mapping of record columns to message field names for this counter feed."""
        sender = self.sender if self.publishes_sender else None
        return {
            column: field
            for column, field in RECORD_FIELDS.items()
            if column == sender or column not in SENDER_COLUMNS
        }


# Downstream consumers and dashboards depend on these topic and index names.
NETWORK = Feed(
    "network",
    "network_xml",
    ".xml",
    topic="xmlt_fast",
    index="filesxmlonly",
    sender="node_id",
)
GZIP = Feed(
    "gzip",
    "gzip_xml",
    ".gz",
    topic="xmlt",
    index="filesgziphere",
    sender="node_id",
    publishes_sender=False,
    packed=True,
    whole_values=True,
)
HARDWARE = Feed(
    "hardware",
    "hardware_xml",
    ".xml",
    topic="xmlhard",
    index="xmlhardware",
    sender="local_dn",
)
CSV = Feed("csv", "lte_csv", ".csv", topic="csv", index="filescsv", time_field="Time")

COUNTER_FEEDS = (NETWORK, GZIP, HARDWARE)
FEEDS = (*COUNTER_FEEDS, CSV)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
