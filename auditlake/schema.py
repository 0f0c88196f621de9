"""Column lists and constants shared by the whole package."""

from __future__ import annotations

# The 27 text columns of the audit table, in table order.
AUDIT_COLUMNS = [
    "RecordType", "CreationTime", "Operation", "OrganizationId", "UserType", "UserKey",
    "Workload", "UserId", "ClientIP", "Activity", "RequestId", "ItemName", "WorkSpaceName",
    "ReportId", "CapacityId", "CapacityName", "DataConnectivityMode", "ArtifactId",
    "ArtifactName", "LastRefreshTime", "ArtifactKind", "isRefreshable", "configuredBy",
    "sku", "state", "capacityUserAccessRight", "region",
]

# The columns the legacy duplicate-removal procedure joined on: all but ReportId.
LEGACY_MATCH_COLUMNS = [c for c in AUDIT_COLUMNS if c != "ReportId"]

# The 26 event fields the feed always declares, in feed order.
DECLARED_EVENT_FIELDS = [
    "Id", "RecordType", "CreationTime", "Operation", "OrganizationId", "UserType", "UserKey",
    "Workload", "UserId", "ClientIP", "UserAgent", "Activity", "IsSuccess", "RequestId",
    "ActivityId", "ItemName", "WorkSpaceName", "DatasetName", "ReportName", "WorkspaceId",
    "ObjectId", "DatasetId", "ReportId", "ReportType", "DistributionMethod", "ConsumptionMethod",
]

# Event fields that only some events carry.
OPTIONAL_EVENT_FIELDS = [
    "CapacityId", "CapacityName", "DataConnectivityMode", "ArtifactId", "ArtifactName",
    "LastRefreshTime", "ArtifactKind",
]

# All 33 named event fields, Id to ArtifactKind.
EVENT_FIELDS = DECLARED_EVENT_FIELDS + OPTIONAL_EVENT_FIELDS

# Integer-coded and boolean event fields; every other named field is text.
INTEGER_EVENT_FIELDS = ["RecordType", "UserType"]
BOOLEAN_EVENT_FIELDS = ["IsSuccess"]
TEXT_EVENT_FIELDS = [
    f for f in EVENT_FIELDS if f not in INTEGER_EVENT_FIELDS + BOOLEAN_EVENT_FIELDS
]

# Landing metadata added to each delivered record.
LANDING_COLUMNS = ["page_id", "landed_at"]

# Audit-table additions: the event identity and the day partition.
EVENT_ID = "EventId"
ACTIVITY_DATE = "activity_date"

# Audit columns that come from dimension tables rather than from the event.
DATASET_AUDIT_COLUMNS = ["isRefreshable", "configuredBy"]
CAPACITY_AUDIT_COLUMNS = ["sku", "state", "capacityUserAccessRight", "region"]
EVENT_AUDIT_COLUMNS = [
    c for c in AUDIT_COLUMNS if c not in DATASET_AUDIT_COLUMNS + CAPACITY_AUDIT_COLUMNS
]

# Byte limit of each relational audit column (varchar(4000)).
AUDIT_COLUMN_BYTES = 4000

# UserType code of service principals.
SERVICE_PRINCIPAL_USER_TYPE = 2

# Operation names used by the reports.
VIEW_REPORT = "ViewReport"
REFRESH_DATASET = "RefreshDataset"
EXPORT_OPERATIONS = ["ExportReport", "DownloadReport"]

# Old pandas-style spellings found in legacy audit rows.
LEGACY_MISSING_SPELLINGS = ["nan", "None"]
LEGACY_BOOLEAN_SPELLINGS = {"True": "true", "False": "false"}
