"""Declared schemas of the raw CRM, lead and master tables.

Business timestamps are zone-less (TIMESTAMP_NTZ); lifecycle times are UTC
wall time. ``proctime`` is the text load stamp whose first 14 characters
read ``yyyyMMddHHmmss``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

S, L, TS, D = StringType(), LongType(), TimestampNTZType(), DateType()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CRM_EVENTS = _schema(
    ("event_id", L), ("event_kind", S), ("opportunity_id", S), ("opportunity_number", S),
    ("number_integration_id", S), ("unique_intender_id", S), ("status_name", S),
    ("creation_datetime", TS), ("event_datetime", TS), ("integrations", S),
    ("property_data", S), ("ownership", S), ("ownership_channel", S),
    ("ownership_subchannel", S), ("segment", S), ("segment_subtype", S), ("zip_code", S),
    ("lead_generation_datetime", TS), ("campaign_standard", S), ("acd_description", S),
    ("booker_user", S), ("visit_appointment_date", TS), ("end_construction_date", TS),
    ("asssigned_user", S), ("allocator_user", S), ("installation_code", S),
    ("installation_date", TS), ("change_reason", S), ("proctime", S),
)

INBOUND_CALLS = _schema(
    ("call_id", L), ("idprospecto", L), ("idnumacd", L), ("id_easycode", L),
    ("bi_campana", S), ("fentradacampana", TS), ("origeninternet", S), ("desorigen", S),
    ("tfncontacto1", S), ("tfncontacto2", S), ("tfnpantalla", S), ("momento", TS),
    ("proctime", S),
)

OUTBOUND_CALLS = _schema(
    ("call_id", L), ("id_easycode", L), ("bi_campana", S), ("ct_visita", TS),
    ("ct_origen", S), ("ct_grupoacd", S), ("ct_tfno_contacto1", S),
    ("ct_tfno_contacto2", S), ("horaprimerallamada", TS), ("moment", TS), ("proctime", S),
)

CONTACT_CENTRE_CALLS = _schema(
    ("call_id", L), ("idprospecto", L), ("idnumacd", L), ("perfildirectorio", L),
    ("scampanacreacionprospecto", S), ("campania", S), ("fentradacampana", TS),
    ("origeninternet", S), ("desorigen", S), ("tr_num_900", S), ("tfncontacto1", S),
    ("tfncontacto2", S), ("tfnpantalla", S), ("ultimoresult", S), ("proctime", S),
)

WEB_FORMS = _schema(
    ("form_id", L), ("perfildirectorio", DecimalType(38, 0)), ("descrct", S),
    ("fentradacampana", TS), ("origeninternet", S), ("tfnpantalla_e", S), ("proctime", S),
)

CONTACT_PROFILES = _schema(
    ("id_easycode", L), ("sidprospecto", S), ("srelacionadaprospectid", S),
    ("scampanacreacionprospecto", S), ("srscampanaoriginal", S), ("srefercampanaorigen", S),
    ("campania", S), ("dfechacreavisita", S), ("proctime", S),
)

CAMPAIGN_OVERRIDES = _schema(("id_prospecto", L), ("campana_crea_real", S), ("proctime", S))

ACD_MASTER = _schema(
    ("idacd", S), ("desacd", S), ("nombre", S), ("medio", S), ("medio_cdm", S),
    ("clasificacion_submedio", S), ("canal", S), ("canal_cdm", S), ("tlf", S),
    ("empresa", S), ("ds_tipologia_campana", S), ("fecha_inicio", D), ("fecha_fin", D),
    ("proctime", S),
)

ORIGIN_MASTER = _schema(
    ("origen", S), ("medio", S), ("medio_cdm", S), ("clasificacion_submedio", S),
    ("canal", S), ("canal_cdm", S), ("compania", S), ("ds_tipologia_campana", S),
    ("fecha_inicio", D), ("fecha_fin", D), ("proctime", S),
)

CAMPAIGN_MASTER = _schema(
    ("altitude", S), ("linea_de_negocio", S), ("fecha_inicio", D), ("fecha_fin", D),
    ("marketing_flag", IntegerType()), ("proctime", S),
)

AGENTS = _schema(("matricula", S), ("campania_actual", S), ("ln", S), ("proctime", S))

CAMPAIGN_MAP = _schema(("campana_contactcenter", S), ("campana_altitude", S))

SCHEMAS: dict[str, StructType] = {
    "crm_events": CRM_EVENTS,
    "inbound_calls": INBOUND_CALLS,
    "outbound_calls": OUTBOUND_CALLS,
    "contact_centre_calls": CONTACT_CENTRE_CALLS, "abandoned_calls": CONTACT_CENTRE_CALLS,
    "web_forms": WEB_FORMS,
    "contact_profiles": CONTACT_PROFILES,
    "campaign_overrides": CAMPAIGN_OVERRIDES,
    "acd_master": ACD_MASTER,
    "origin_master": ORIGIN_MASTER,
    "campaign_master": CAMPAIGN_MASTER,
    "agents": AGENTS,
    "campaign_map": CAMPAIGN_MAP,
}

# Tables carrying a proctime load stamp, in the order reports list them.
LOAD_STAMPED = [name for name, schema in SCHEMAS.items() if "proctime" in schema.fieldNames()]

# Record ids of the tables whose rows are whole-row redeliveries when equal.
KEYS = {
    "crm_events": "event_id",
    "inbound_calls": "call_id",
    "outbound_calls": "call_id",
    "contact_centre_calls": "call_id", "abandoned_calls": "call_id",
    "web_forms": "form_id",
}
