"""The subscriber churn table: the one concrete spec the pipeline runs with.

The values below fix how delivery files bind and what the layers are called, so they must stay as stated:
the 21 header names in binding order, their lower-case layer names, the declared landing (Avro) types, the curated
types, the partition column, the validation rules, the blank default of total charges, the value encoded as 1 for
each flag column, and the feature-table names.
"""

from __future__ import annotations

from strata.spec import ColumnSpec, TableSpec

TABLE_NAME = "customers"
FEATURE_TABLE_NAME = "master_churn"

# (position, header name, layer name, declared Avro type, curated type, feature name, value encoded as 1)
_COLUMNS = [
    (1, "customerID", "customerid", "string", "string", "customerid", None),
    (2, "gender", "gender", "string", "string", "gender_bin", "Female"),
    (3, "SeniorCitizen", "seniorcitizen", "int", "int", "seniorcitizen", None),
    (4, "Partner", "partner", "string", "string", "partner_bin", "Yes"),
    (5, "Dependents", "dependents", "string", "string", "dependents_bin", "Yes"),
    (6, "tenure", "tenure", "int", "int", "tenure", None),
    (7, "PhoneService", "phoneservice", "string", "string", None, None),
    (8, "MultipleLines", "multiplelines", "string", "string", None, None),
    (9, "InternetService", "internetservice", "string", "string", None, None),
    (10, "OnlineSecurity", "onlinesecurity", "string", "string", None, None),
    (11, "OnlineBackup", "onlinebackup", "string", "string", None, None),
    (12, "DeviceProtection", "deviceprotection", "string", "string", None, None),
    (13, "TechSupport", "techsupport", "string", "string", None, None),
    (14, "StreamingTV", "streamingtv", "string", "string", None, None),
    (15, "StreamingMovies", "streamingmovies", "string", "string", None, None),
    (16, "Contract", "contract", None, "string", "contract", None),
    (17, "PaperlessBilling", "paperlessbilling", "string", "string", None, None),
    (18, "PaymentMethod", "paymentmethod", "string", "string", None, None),
    (19, "MonthlyCharges", "monthlycharges", "double", "double", "monthlycharges", None),
    (20, "TotalCharges", "totalcharges", "string", "double", "totalcharges", None),
    (21, "Churn", "churn", "string", "string", "label", "Yes"),
]

CUSTOMERS = TableSpec(
    TABLE_NAME,
    tuple(
        ColumnSpec(
            position=pos,
            source_name=src,
            target_name=tgt,
            avro_type=avro,
            curated_type=cur,
            is_partition=(tgt == "contract"),
            not_null=(tgt == "customerid"),
            min_value=0 if tgt == "tenure" else None,
            blank_default="0" if tgt == "totalcharges" else None,
            flag_value=flag,
            feature_name=feat,
        )
        for pos, src, tgt, avro, cur, feat, flag in _COLUMNS
    ),
)

HEADER_NAMES = CUSTOMERS.source_names
FEATURE_NAMES = CUSTOMERS.feature_names
