"""Vocabularies of the customer record: the canonical spelling of every category.

These are the values of the retention data model (a telecom churn record);
validation matches trimmed text against them ignoring case, and the analysis set
carries the spelling given here.
"""

from __future__ import annotations

YES_NO = ["Yes", "No"]
INTERNET_ADDON = ["Yes", "No", "No internet service"]

# Column -> allowed values, each in its canonical spelling.
CATEGORY_VOCAB = {
    "gender": ["Male", "Female"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": INTERNET_ADDON,
    "OnlineBackup": INTERNET_ADDON,
    "DeviceProtection": INTERNET_ADDON,
    "TechSupport": INTERNET_ADDON,
    "StreamingTV": INTERNET_ADDON,
    "StreamingMovies": INTERNET_ADDON,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": ["Electronic check", "Mailed check", "Bank transfer (automatic)",
                      "Credit card (automatic)"],
    "Churn": YES_NO,
}

# The 15 categorical attributes (gender to PaymentMethod), without the label.
CATEGORICAL_COLUMNS = [c for c in CATEGORY_VOCAB if c != "Churn"]

# Numeric ranges checked by validation.
TENURE_RANGE = (0, 72)
SENIOR_VALUES = (0, 1)

# Tenure bands in months: (ordinal, label, lowest month, highest month).
TENURE_BANDS = [
    (1, "New (0-12mo)", 0, 12),
    (2, "Established (13-36mo)", 13, 36),
    (3, "Loyal (37-60mo)", 37, 60),
    (4, "Veteran (60mo+)", 61, 72),
]

# Binary columns label-encoded to 0/1 and the columns one-hot encoded.
LABEL_ENCODED = ["gender", "Partner", "Dependents", "Churn"]
ONE_HOT = ["Contract", "PaymentMethod", "InternetService"]
SCALED = ["tenure", "MonthlyCharges", "TotalCharges"]

MODEL_NAMES = ["LogisticRegression", "RandomForest"]
