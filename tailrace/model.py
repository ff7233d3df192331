"""Constants defined by the CDC format: system columns, ops and protocols."""

from enum import IntEnum

# System columns of a change row.
VERSION_COL = "ums_id_"
EVENT_TIME_COL = "ums_ts_"
OP_COL = "ums_op_"
UID_COL = "ums_uid_"
ACTIVE_COL = "ums_active_"
SYSTEM_PREFIX = "ums_"
BEFORE_PREFIX = "ums_b_"
CHANGE_COLUMNS = (VERSION_COL, EVENT_TIME_COL, OP_COL)

# Operation codes. A before-image shares its version with the update it precedes.
INSERT = "i"
UPDATE = "u"
DELETE = "d"
BEFORE = "b"

# Message protocols.
INITIAL_PROTOCOL = "data_initial_data"
INCREMENT_PROTOCOL = "data_increment_data"
BATCH_PROTOCOL = "data_batch_data"
HEARTBEAT_PROTOCOL = "data_increment_heartbeat"
DATA_PROTOCOLS = (INITIAL_PROTOCOL, INCREMENT_PROTOCOL, BATCH_PROTOCOL)
CHANGE_PROTOCOLS = (INITIAL_PROTOCOL, INCREMENT_PROTOCOL)
CONTROL_PROTOCOLS = (
    HEARTBEAT_PROTOCOL,
    "data_increment_termination",
    "data_batch_termination",
)

# Report protocols.
STATS_REPORT = "feedback_flow_stats"
ERROR_REPORT = "feedback_flow_error"
OFFSET_REPORT = "feedback_stream_topic_offset"

# Namespaces of this source system use plain JSON; all others use envelopes.
PLAIN_JSON_SYSTEM = "kafka"

# Sentinel string that some producers send instead of null.
NULL_MARKER = "_NULL_"

# Columns of a raw message.
KEY = "msg_key"
BODY_COL = "msg_value"
ARRIVAL_TIME_COL = "arrived_at"
MESSAGE_ID_COLUMNS = ("topic", "partition_no", "msg_offset")
MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, "
    "msg_key string, msg_value string, arrived_at timestamp"
)

# Internal metadata columns, carried alongside the business columns but never exposed in targets.
POSITION_COL = (
    "ums_position_"  # struct that sorts in log order; tiebreaker for equal versions
)
SOURCE_COL = "ums_source_"  # struct of protocol, namespace, arrival date and key fields missing from the message
REJECT_COL = "ums_reject_"  # struct of reason, field, message key and raw content; null for valid rows
KEY_CELLS_COL = "ums_key_cells_"  # struct of the raw key field values
INTERNAL_COLUMNS = (POSITION_COL, SOURCE_COL, REJECT_COL, KEY_CELLS_COL)
ORIGIN_COL = "ums_origin_"  # in keyed tables: the type of writer that produced the row


class Origin(IntEnum):
    """Writer types for keyed table rows, in order of precedence when versions are equal."""

    SEED = 0
    STREAM = 1
    JOB = 2
