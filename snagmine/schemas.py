"""The tracker's data model: one report per bug, and one change log per attribute."""

# Attributes that have a change log. Each log is dumped to "<attribute>.json".
ATTRIBUTES = (
    "assigned_to",
    "cc",
    "bug_status",
    "priority",
    "severity",
    "product",
    "component",
    "op_sys",
    "version",
    "short_desc",
    "resolution",
)
TEXT_ATTRIBUTES = ("short_desc", "resolution")
TRIAGE_ATTRIBUTES = ("priority", "severity")
CATEGORY_ATTRIBUTES = ("product", "component", "op_sys", "version")

REPORT_FIELDS = ("opening", "reporter", "current_status", "current_resolution")
HISTORY_COLUMNS = ("id", "attr", "changed_at", "what", "who")
MESSAGE_KEY = ("msg_partition", "msg_offset")

REPORTS_SCHEMA = "id bigint, opening bigint, reporter string, current_status string, current_resolution string"
HISTORY_SCHEMA = "id bigint, attr string, changed_at bigint, what string, who string"
DUMP_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
EXPORT_FILES_SCHEMA = "export_id bigint, file_name string, file_text string"
MESSAGES_SCHEMA = "msg_offset bigint, msg_partition int, topic string, sent_at timestamp, msg_key binary, msg_value string"
LABELS_SCHEMA = "id bigint, problem_class int"
TEMPLATES_SCHEMA = "template_id bigint, template_text string"
WORDS_SCHEMA = "term string"
