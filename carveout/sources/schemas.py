"""Declared schemas of the clinic extract, one per table.

A scan compares every file with its declaration, so a file whose columns or
types drifted fails the job with the table's name instead of producing wrong
joins later. GUIDs are 36-character text; dates stored as text are
``yyyyMMdd``; timestamps carry no time zone; money is ``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CLINIC_TABLE_DDL = {
    "practice": "practice_id string, practice_name string, delete_ind string, create_timestamp timestamp_ntz",
    "person": (
        "person_id string, person_nbr bigint, practice_id string, last_name string, first_name string, "
        "date_of_birth string, sex string, ssn string, address_line_1 string, home_phone string, "
        "day_phone string, alt_phone string, email_address string, expired_ind string, expired_date string, "
        "image_id string, create_timestamp timestamp_ntz, modify_timestamp timestamp_ntz"
    ),
    "patient_encounter": (
        "enc_id string, enc_nbr bigint, person_id string, practice_id string, enc_timestamp timestamp_ntz, "
        "rendering_provider_id string, location_name string, billable_ind string, enc_status string, "
        "create_timestamp timestamp_ntz, modify_timestamp timestamp_ntz"
    ),
    "appointments": (
        "appt_id string, person_id string, enc_id string, practice_id string, appt_date string, "
        "begintime string, duration int, last_name string, first_name string, description string, "
        "address_line_1 string, work_phone string, home_phone string, delete_ind string, "
        "create_timestamp timestamp_ntz"
    ),
    "claims": (
        "claim_id string, person_id string, enc_id string, practice_id string, patient_last_name string, "
        "patient_first_name string, patient_sex string, patient_address_line_1 string, patient_phone string, "
        "resp_party_last_name string, resp_party_first_name string, resp_party_address_line_1 string, "
        "claim_status string, total_amt decimal(12,2), create_timestamp timestamp_ntz"
    ),
    "transactions": (
        "trans_id string, person_id string, enc_id string, tran_type string, tran_amt decimal(12,2), "
        "post_date date, batch_info string, create_timestamp timestamp_ntz"
    ),
    "trans_detail": (
        "uniq_id bigint, trans_id string, claim_id string, paid_amt decimal(12,2), adj_amt decimal(12,2), "
        "net_amt decimal(12,2), post_date date, row_timestamp binary"
    ),
    "chart_notes": (
        "note_id string, pt_id string, encid string, note_type string, note_text string, created_by int, "
        "create_timestamp timestamp_ntz"
    ),
    "sig_events": (
        "event_id bigint, person_id string, user_id int, event_timestamp timestamp_ntz, event_type string, "
        "source_table string, workstation string, description string"
    ),
    "configuration_options": (
        "option_id bigint, app_name string, key_name string, option_value string, practice_id string, "
        "modify_timestamp timestamp_ntz"
    ),
    "catalog_columns": (
        "object_id bigint, table_schema string, table_name string, object_kind string, "
        "create_date timestamp_ntz, column_id int, column_name string, type_name string, max_length int, "
        "is_identity boolean, is_computed boolean"
    ),
    "index_registry": "table_name string, index_name string, index_columns string, is_clustered string",
}

# The tables an extract folder holds, in report order.
CLINIC_TABLES = tuple(CLINIC_TABLE_DDL)


def declared_schema(table: str) -> StructType:
    """The declared schema of one extract table."""
    return StructType.fromDDL(CLINIC_TABLE_DDL[table])
