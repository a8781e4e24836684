"""Warehouse column names shared by most jobs."""

FEED = "feed"
ROW_ID = "row_id"
POLICY_NO = "policy_no"
START = "policy_start_date"
END = "policy_end_date"
ISSUED = "policy_issue_date"
LOADED_AT = "loaded_at"
MONTH = "month_text"

PREMIUM = "total_premium_payable"
NET_PREMIUM = "net_premium"

# Identifiers after cleansing.
NAME = "cleaned_insured_name"
REGISTRATION = "cleaned_veh_reg_no"
CHASSIS = "cleaned_chassis_no"
ENGINE = "cleaned_engine_no"
MODEL = "cleaned_model"
BRANCH = "cleaned_new_branch_name"

# Canonical values chosen when the feeds are merged.
CORRECTED_NAME = "corrected_name"
CORRECTED_CHASSIS = "corrected_chassis_no"

CUSTOMER_KEY = "customer_id_base"
CUSTOMER_ID = "customer_id"

CHANNEL = "new_vertical"
PRODUCT = "product_name_2"

REASON = "removal_reason"
RUN_TIME = "pipeline_run_time"
