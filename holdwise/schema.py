"""Canonical holdings schema, report header maps and the metric registry."""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS = ["isin", "report_date", "account_code"]

# The fifteen canonical holdings columns in their fixed order.
CANONICAL_COLUMNS = [
    "report_date", "account_code", "account_name", "isin", "target_name",
    "target_kind", "class_type", "units", "nav", "currency", "mv_account",
    "mv_target", "issue_size", "nav_ratio", "asset_ratio",
]

DOUBLE_COLUMNS = ["units", "nav", "mv_account", "mv_target", "nav_ratio", "asset_ratio"]
LONG_COLUMNS = ["issue_size"]
TEXT_COLUMNS = ["account_code", "account_name", "isin", "target_name",
                "target_kind", "class_type", "currency"]

CANONICAL_TYPES = {
    "report_date": T.DateType(),
    **{c: T.StringType() for c in TEXT_COLUMNS},
    **{c: T.DoubleType() for c in DOUBLE_COLUMNS},
    **{c: T.LongType() for c in LONG_COLUMNS},
}

CANONICAL_SCHEMA = T.StructType([T.StructField(c, CANONICAL_TYPES[c]) for c in CANONICAL_COLUMNS])

# Column order of the stored table: key first, then the rest, then the
# later-added free-text remark.
STORED_COLUMNS = ["isin", "report_date", "account_code", "account_name", "target_name",
                  "target_kind", "class_type", "units", "nav", "currency", "mv_account",
                  "mv_target", "issue_size", "nav_ratio", "asset_ratio", "remark"]

STORED_SCHEMA = T.StructType(
    [T.StructField(c, CANONICAL_TYPES.get(c, T.StringType())) for c in STORED_COLUMNS])

# Display headers of the canonical columns as they appear in the metadata
# layout and in exported files (the date column is not exported).
DISPLAY_HEADERS = {
    "report_date": "檢查日期",
    "account_code": "專戶代號",
    "account_name": "專戶名稱",
    "isin": "ISIN",
    "target_name": "標的名稱",
    "target_kind": "標的種類",
    "class_type": "類型別",
    "units": "庫存單位數",
    "nav": "基金淨值/ETF收盤價",
    "currency": "商品幣別",
    "mv_account": "持有市值(帳戶幣別)",
    "mv_target": "持有市值(標的幣別)",
    "issue_size": "標的發行規模（標的幣別）或流通股數",
    "nav_ratio": "佔淨資產比重(%)",
    "asset_ratio": "佔標的資產或單位數比重(%)",
}

# Exported files show the currency column under a shorter header.
EXPORT_HEADER_OVERRIDES = {"currency": "幣別"}

# Metadata-layout header text -> canonical column (data columns only).
CATHAY_HEADER_MAP = {
    "ISIN": "isin",
    "標的名稱": "target_name",
    "標的種類": "target_kind",
    "類型別": "class_type",
    "庫存單位數": "units",
    "基金淨值/ETF收盤價": "nav",
    "商品幣別": "currency",
    "持有市值(帳戶幣別)": "mv_account",
    "持有市值(標的幣別)": "mv_target",
    "標的發行規模（標的幣別）或流通股數": "issue_size",
    "佔淨資產比重(%)": "nav_ratio",
    "佔標的資產或單位數比重(%)": "asset_ratio",
}

# Per-account layout: the ten source headers that must all be present, and
# the canonical column each one feeds.
CTBC_HEADER_MAP = {
    "代操帳戶名稱": "account_name",
    "庫存日期": "report_date",
    "ISIN CODE": "isin",
    "證券名稱": "target_name",
    "庫存股數": "units",
    "收盤價": "nav",
    "證券幣別": "currency",
    "流通在外單位數": "issue_size",
    "占淨資產": "nav_ratio",
    "占發行單位數": "asset_ratio",
}

# Labels of the metadata cells read from the first rows of a sheet.
ACCOUNT_CODE_LABEL = "專戶代號"
ACCOUNT_NAME_LABEL = "專戶名稱"
CHECK_DATE_LABEL = "檢查日期"
METADATA_SCAN_ROWS = 12

# Custodian labels shown for each detected layout.
LAYOUT_LABELS = {"cathay": "國泰世華", "ctbc": "中信"}
UNKNOWN_LAYOUT_LABEL = "無法辨識"

ACCEPTED_SUFFIXES = ["xlsx", "xls", "msg"]

# Metric registry per mode: metric -> reduction, in the order offered.
METRICS = {
    "target": {"units": "sum", "mv_target": "sum", "nav": "mode",
               "issue_size": "mode", "asset_ratio": "sum"},
    "account": {"mv_account": "sum", "units": "sum", "nav_ratio": "sum"},
}
DEFAULT_METRIC = {"target": "mv_target", "account": "mv_account"}
DEFAULT_MODE = "target"

# Selection column and component column per mode.
MODE_COLUMNS = {"target": ("target_name", "account_name"),
                "account": ("account_name", "target_name")}

# Series names of the summary line of a trend.
SUMMARY_SERIES = {"sum": "總計", "mode": "眾數（所有專戶資料；並列時取最小值）"}

# Metrics a one-day distribution may show per mode.
DISTRIBUTION_METRICS = {"target": ["units", "mv_target"], "account": ["mv_account", "units"]}
