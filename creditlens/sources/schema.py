"""Declared schemas and column roles of the credit tables.

Every source table is described by the physical type each column should have
(integers bigint, amounts double, categoricals and flags string) and by the
role it plays in feature building: ``id``, ``label``, ``categorical``,
``flag`` (text yes/no), ``binary`` (0/1 integer) or ``numeric``.
"""

from __future__ import annotations

# The 14 measures of the building family; each comes as _avg, _mode and _medi.
BUILDING_MEASURES = [
    "apartments", "basementarea", "years_beginexpluatation", "years_build",
    "commonarea", "elevators", "entrances", "floorsmax", "floorsmin",
    "landarea", "livingapartments", "livingarea", "nonlivingapartments",
    "nonlivingarea",
]
BUILDING_SUFFIXES = ["avg", "mode", "medi"]
BUILDING_NUMERIC = [f"{m}_{s}" for s in BUILDING_SUFFIXES for m in BUILDING_MEASURES] + [
    "totalarea_mode"]
BUILDING_CATEGORICAL = ["fondkapremont_mode", "housetype_mode", "wallsmaterial_mode",
                        "emergencystate_mode"]

APPLICATION_CATEGORICAL = [
    "name_contract_type", "code_gender", "name_type_suite", "name_income_type",
    "name_education_type", "name_family_status", "name_housing_type",
    "occupation_type", "organization_type", "weekday_appr_process_start",
] + BUILDING_CATEGORICAL
APPLICATION_TEXT_FLAGS = ["flag_own_car", "flag_own_realty"]
APPLICATION_BINARY = [
    "flag_mobil", "flag_emp_phone", "flag_work_phone", "flag_cont_mobile",
    "flag_phone", "flag_email", "reg_region_not_live_region",
    "reg_region_not_work_region", "live_region_not_work_region",
    "reg_city_not_live_city", "reg_city_not_work_city", "live_city_not_work_city",
] + [f"flag_document_{i}" for i in range(2, 22)]
APPLICATION_INTEGER = [
    "cnt_children", "days_birth", "days_employed", "days_id_publish",
    "region_rating_client", "region_rating_client_w_city", "hour_appr_process_start",
]
APPLICATION_DOUBLE = [
    "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price",
    "region_population_relative", "days_registration", "own_car_age",
    "cnt_fam_members", "ext_source_1", "ext_source_2", "ext_source_3",
    "obs_30_cnt_social_circle", "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle", "def_60_cnt_social_circle",
    "days_last_phone_change",
    "amt_req_credit_bureau_hour", "amt_req_credit_bureau_day",
    "amt_req_credit_bureau_week", "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_qrt", "amt_req_credit_bureau_year",
] + BUILDING_NUMERIC


def _typed(pairs_by_type: dict[str, list[str]]) -> dict[str, str]:
    out: dict[str, str] = {}
    for type_name, cols in pairs_by_type.items():
        for c in cols:
            out[c] = type_name
    return out


APPLICATION_TEST_TYPES = _typed({
    "bigint": ["sk_id_curr"] + APPLICATION_BINARY + APPLICATION_INTEGER,
    "string": APPLICATION_CATEGORICAL + APPLICATION_TEXT_FLAGS,
    "double": APPLICATION_DOUBLE,
})
APPLICATION_TRAIN_TYPES = {"sk_id_curr": "bigint", "target": "bigint", **APPLICATION_TEST_TYPES}

BUREAU_TYPES = _typed({
    "bigint": ["sk_id_curr", "sk_id_bureau", "days_credit", "credit_day_overdue",
               "cnt_credit_prolong", "days_credit_update"],
    "string": ["credit_active", "credit_currency", "credit_type"],
    "double": ["days_credit_enddate", "days_enddate_fact", "amt_credit_max_overdue",
               "amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_limit",
               "amt_credit_sum_overdue", "amt_annuity"],
})

BUREAU_BALANCE_TYPES = {"sk_id_bureau": "bigint", "months_balance": "bigint",
                        "status": "string"}

PREVIOUS_CATEGORICAL = [
    "name_contract_type", "name_contract_status", "weekday_appr_process_start",
    "name_cash_loan_purpose", "name_payment_type", "code_reject_reason",
    "name_type_suite", "name_client_type", "name_goods_category", "name_portfolio",
    "name_product_type", "channel_type", "name_seller_industry", "name_yield_group",
    "product_combination",
]
PREVIOUS_TYPES = _typed({
    "bigint": ["sk_id_prev", "sk_id_curr", "nflag_last_appl_in_day", "days_decision",
               "hour_appr_process_start", "sellerplace_area"],
    "string": PREVIOUS_CATEGORICAL + ["flag_last_appl_per_contract"],
    "double": ["amt_annuity", "amt_application", "amt_credit", "amt_down_payment",
               "amt_goods_price", "rate_down_payment", "rate_interest_primary",
               "rate_interest_privileged", "cnt_payment", "days_first_drawing",
               "days_first_due", "days_last_due_1st_version", "days_last_due",
               "days_termination", "nflag_insured_on_approval"],
})

POS_CASH_TYPES = _typed({
    "bigint": ["sk_id_prev", "sk_id_curr", "months_balance", "sk_dpd", "sk_dpd_def"],
    "double": ["cnt_instalment", "cnt_instalment_future"],
    "string": ["name_contract_status"],
})

CREDIT_CARD_TYPES = _typed({
    "bigint": ["sk_id_prev", "sk_id_curr", "months_balance", "amt_credit_limit_actual",
               "cnt_drawings_current", "sk_dpd", "sk_dpd_def"],
    "string": ["name_contract_status"],
    "double": ["amt_balance", "amt_drawings_atm_current", "amt_drawings_current",
               "amt_drawings_other_current", "amt_drawings_pos_current",
               "amt_inst_min_regularity", "amt_payment_current",
               "amt_payment_total_current", "amt_receivable_principal", "amt_recivable",
               "amt_total_receivable", "cnt_drawings_atm_current",
               "cnt_drawings_other_current", "cnt_drawings_pos_current",
               "cnt_instalment_mature_cum"],
})

INSTALLMENTS_TYPES = _typed({
    "bigint": ["sk_id_prev", "sk_id_curr", "num_instalment_number"],
    "double": ["num_instalment_version", "days_instalment", "days_entry_payment",
               "amt_instalment", "amt_payment"],
})

COLUMN_DICTIONARY_TYPES = {"row_index": "bigint", "table_name": "string",
                           "row_name": "string", "description": "string",
                           "special": "string"}

DECLARED_TYPES: dict[str, dict[str, str]] = {
    "application_train": APPLICATION_TRAIN_TYPES,
    "application_test": APPLICATION_TEST_TYPES,
    "bureau": BUREAU_TYPES,
    "bureau_balance": BUREAU_BALANCE_TYPES,
    "previous_application": PREVIOUS_TYPES,
    "pos_cash_balance": POS_CASH_TYPES,
    "credit_card_balance": CREDIT_CARD_TYPES,
    "installments_payments": INSTALLMENTS_TYPES,
}

CREDIT_TABLES = list(DECLARED_TYPES)

# Role of each column per table, used by the automatic aggregation.
ID_COLUMNS = {"sk_id_curr", "sk_id_bureau", "sk_id_prev"}
LABEL_COLUMN = "target"
KEY = "sk_id_curr"


def roles(table: str) -> dict[str, str]:
    """Map each declared column of ``table`` to its role."""
    if table not in DECLARED_TYPES:
        raise ValueError(f"unknown table {table!r}; known: {CREDIT_TABLES}")
    out = {}
    for col, typ in DECLARED_TYPES[table].items():
        if col in ID_COLUMNS:
            out[col] = "id"
        elif col == LABEL_COLUMN:
            out[col] = "label"
        elif col in APPLICATION_TEXT_FLAGS or col == "flag_last_appl_per_contract":
            out[col] = "flag"
        elif typ == "string":
            out[col] = "categorical"
        else:
            out[col] = "numeric"
    return out
