"""The clinic preset: the rules for a practice-management and records extract.

Representatives are the most active patient of each practice in twelve age
and sex slots. Their identifying fields are replaced in nine tables by a fake
identity that belongs to the slot, existing test patients are pinned, everyone
else is flagged as expired, bulky or sensitive tables are emptied, and every
keyed table is cut to the kept people, claims, encounters and transactions.
"""

from __future__ import annotations

import datetime as dt

from carveout.policy import (
    ADDRESS,
    FIRST,
    LAST,
    PHONE,
    SEX,
    SSN,
    BackupRule,
    Cohort,
    Field,
    KeyRule,
    MaskRule,
    Policy,
    PurgeRule,
    SeedRow,
    TextRule,
)

D = dt.date

# Age bands, in slot-pair order: label, exclusive lower bound, inclusive
# lower bound, inclusive upper bound, and the fake last names for the male
# (odd) and female (even) slot.
AGE_BANDS = (
    ("Newborn", D(2008, 8, 21), None, None, "TesttA", "TesttB"),
    ("Infant", None, D(2006, 11, 1), D(2008, 8, 31), "TesttC", "TesttD"),
    ("Child", None, D(1993, 11, 1), D(2003, 8, 15), "TesttE", "TesttF"),
    ("HighSch", None, D(1991, 11, 1), D(1993, 8, 15), "TesttG", "TesttH"),
    ("Adult", None, D(1944, 11, 1), D(1990, 8, 15), "TesttX", "TesttX"),
    ("Elderly", None, D(1908, 11, 1), D(1943, 11, 1), "TesttY", "TesttZ"),
)


def clinic_cohorts() -> tuple[Cohort, ...]:
    """Twelve slots; slot ``n`` gets SSN ``111220000+n``, phone ``2220000+n``
    and the address ``n`` written three times followed by `` Test Street``."""
    out = []
    for band_no, (label, after, lo, hi, male_last, female_last) in enumerate(AGE_BANDS):
        for offset, (sex, word, last) in enumerate((("M", "Male", male_last), ("F", "Female", female_last))):
            n = band_no * 2 + offset + 1
            out.append(
                Cohort(
                    slot=n,
                    label=label,
                    sex=sex,
                    last_name=last,
                    first_name=label + word,
                    ssn=str(111220000 + n),
                    address1=str(n) * 3 + " Test Street",
                    phone=str(2220000 + n),
                    born_after=after,
                    born_from=lo,
                    born_to=hi,
                )
            )
    return tuple(out)


# Mask assignments per table. Spaces inside literals are significant.
CLINIC_MASKS = (
    MaskRule(
        "person",
        (
            ("last_name", (LAST,)),
            ("first_name", (FIRST,)),
            ("ssn", (SSN,)),
            ("address_line_1", (ADDRESS,)),
            ("home_phone", ("111", PHONE)),
            ("day_phone", ("222", PHONE)),
            ("alt_phone", ("333", PHONE)),
            ("email_address", ("Test@Test.Com",)),
            ("sex", (SEX,)),
        ),
    ),
    MaskRule(
        "patient",
        (
            ("user_defined1", ("Shirley ", LAST)),
            ("user_defined2", ("444 ", PHONE)),
            ("user_defined3", ("CA X", PHONE)),
        ),
    ),
    MaskRule("patient_", (("full_name", (FIRST, " ", LAST)),)),
    MaskRule(
        "appointments",
        (
            ("last_name", (LAST,)),
            ("first_name", (FIRST,)),
            ("description", (LAST, ", ", FIRST)),
            ("address_line_1", (ADDRESS,)),
            ("work_phone", ("222", PHONE)),
            ("home_phone", ("111", PHONE)),
        ),
    ),
    MaskRule("doc_queue_final", (("last_name", (LAST,)), ("first_name", (FIRST,)))),
    MaskRule(
        "lab_results_p",
        (
            ("last_name", (Field("last_name", upper=True),)),
            ("first_name", (Field("first_name", upper=True),)),
            ("alt_patient_id", (SSN,)),
            ("sex", (SEX,)),
            ("address_line_1", (ADDRESS,)),
            ("work_phone", ("222", PHONE)),
            ("home_phone", ("111", PHONE)),
        ),
    ),
    MaskRule("dsc_master_", (("full_name", (FIRST, " ", LAST)),)),
    MaskRule("pat_apt_hist", (("appt_subject", (LAST, ", ", FIRST)),)),
    MaskRule(
        "claims",
        (
            ("patient_last_name", (LAST,)),
            ("patient_first_name", (FIRST,)),
            ("patient_sex", (SEX,)),
            ("patient_address_line_1", (ADDRESS,)),
            ("patient_phone", ("111", PHONE)),
            ("resp_party_last_name", ("Bloggs",)),
            ("resp_party_first_name", ("Joseph",)),
            ("resp_party_address_line_1", ("12345 HighTest St",)),
        ),
    ),
)

# Free text that names the patient it belongs to.
CLINIC_TEXTS = (
    TextRule("chart_notes", "note_text", "pt_id"),
    TextRule("sig_events", "description"),
    TextRule("intrf_queue", "payload"),
)

KEEP_SET_TABLE = "persons_to_keep"

# Tables the person pass never cuts, besides the keep set itself.
PERSON_PASS_EXEMPT = (
    "nxmd_xml_data_enterp_cnfg",
    "intrf_queue",
    "ngweb_enrollments",
    "nxmd_practices",
    "user_person_filter",
    "intrf_optical_scan",
)

# Subsetting passes, run in this order; each parent is frozen when its pass starts.
CLINIC_KEY_RULES = (
    KeyRule(
        1,
        "person",
        KEEP_SET_TABLE,
        "person_id",
        ("person_id", "pt_id"),
        width=(">=", 16),
        exempt=(KEEP_SET_TABLE,) + PERSON_PASS_EXEMPT,
    ),
    KeyRule(2, "claim", "claims", "claim_id", ("claim_id",), exempt=("claims",)),
    KeyRule(
        3,
        "encounter",
        "patient_encounter",
        "enc_id",
        ("encid", "enc_id", "enct_id"),
        exempt=("patient_encounter", "proctrig_xref", "proctrig_xref_kuu"),
        blocked_by="person_id",
    ),
    KeyRule(4, "transaction", "transactions", "trans_id", ("trans_id",), width=("==", 16), exempt=("transactions",)),
)

# Bulky or sensitive tables emptied by a strip run (67 tables): images, the
# event log, prescribing settings, the patient portal, formularies, the
# document store, and history and summary tables.
CLINIC_EMPTIED_TABLES = (
    "images",
    "sig_events",
    "surescripts_config",
    "ngweb_account",
    "ngweb_account_settings",
    "ngweb_appointment_req",
    "ngweb_appointment_resp",
    "ngweb_comm_attach_xref",
    "ngweb_comm_recpts",
    "ngweb_communications",
    "ngweb_email_address",
    "ngweb_evaluation_req",
    "ngweb_grant",
    "ngweb_imh_question_series",
    "ngweb_imh_question_state",
    "ngweb_msg_sub_categories",
    "ngweb_online_identities",
    "ngweb_pat_alt_pharm",
    "ngweb_payment_prv_config",
    "ngweb_person",
    "ngweb_person_address",
    "ngweb_phone_number",
    "ngweb_rout_tree",
    "ngweb_routing_list",
    "ngweb_statement_payment",
    "nxmd_enrollment_xref",
    "nxmd_enterp_practice_xref",
    "nxmd_enterprise",
    "nxmd_enterprise_system_xref",
    "nxmd_export",
    "nxmd_import",
    "nxmd_loc_systemxref",
    "nxmd_location",
    "nxmd_med_renewals",
    "nxmd_medication_request_log",
    "nxmd_message_reject",
    "nxmd_onetime_profile",
    "nxmd_pat_systemxref",
    "nxmd_pat_template_import",
    "nxmd_person_policy",
    "nxmd_practice_systemxref",
    "nxmd_practice_web_settings",
    "nxmd_practice_web_text",
    "nxmd_prv_systemxref",
    "nxmd_systems",
    "nxmd_template_export_policy",
    "nxmd_template_set_assignments",
    "nxmd_template_set_data",
    "nxmd_template_set_members",
    "nxmd_template_sets",
    "ng_rxh_altformu_med_data",
    "ng_rxh_copay_drug_specific",
    "ng_rxh_copay_summary",
    "ng_rxh_coverage_data",
    "ng_rxh_coverage_mstr",
    "ng_rxh_coverage_qty_limit",
    "ng_rxh_coverage_qty_limits",
    "ng_rxh_coverage_res_links",
    "ng_rxh_coverage_step_data",
    "ng_rxh_formulary_med_data",
    "ng_rxh_formulary_med_data_upd",
    "ng_rxh_formulary_mstr",
    "page",
    "document",
    "transfer",
    "advisor_history",
    "service_item_summary",
)

# The seed row added to the emptied prescribing settings: the last-file date
# is set 999 days past the run time so the module does not complain.
CLINIC_SEEDS = (
    SeedRow(
        "surescripts_config",
        (
            ("config_id", "PDR_LAST_FILE_DATE_TIME"),
            ("config_value", "@now+999d"),
            ("created_by", 0),
            ("modified_by", 0),
            ("create_timestamp", "@now"),
            ("modify_timestamp", "@now"),
        ),
    ),
)

# Leftover copies: names containing these words, ending in ``_old`` or in
# four digits, unless exempt by prefix or listed in the index registry.
CLINIC_BACKUP_RULE = BackupRule(
    contains=("bak", "bkp", "backup", "bkup"),
    suffixes=("_old",),
    numeric_tail=4,
    exempt_prefixes=("ndc_reuse_statistics",),
    registry_table="index_registry",
    registry_column="table_name",
)


def clinic_policy(free_text: bool = False) -> Policy:
    """The clinic preset as a policy; ``free_text`` also masks notes, messages and event texts."""
    return Policy(
        root_table="person",
        root_key="person_id",
        tenant_table="practice",
        tenant_key="practice_id",
        activity_table="patient_encounter",
        activity_key="person_id",
        birth_date="date_of_birth",
        sex="sex",
        cohorts=clinic_cohorts(),
        masks=CLINIC_MASKS,
        pin_column="last_name",
        pin_prefix="Testt",
        flag_column="expired_ind",
        flag_date_column="expired_date",
        flag_value="Y",
        flag_date_value="22000101",
        key_rules=CLINIC_KEY_RULES,
        keep_set_table=KEEP_SET_TABLE,
        emptied_tables=CLINIC_EMPTIED_TABLES,
        purges=(PurgeRule("configuration_options", "app_name", "ePrescribing"),),
        seeds=CLINIC_SEEDS,
        cleared_columns=(("person", "image_id"),),
        generated_columns=("row_timestamp",),
        backup_rule=CLINIC_BACKUP_RULE,
        texts=CLINIC_TEXTS if free_text else (),
    )
