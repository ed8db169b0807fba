"""Business codes, lists and thresholds used by the jobs.

The values are the ones the sales-funnel reporting depends on; they are
grouped in frozen dataclasses so a deployment can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Lifecycle message kinds, as stored in crm_events.event_kind.
CREATED = "opportunity_created"
BOOKED = "visit_booked"
ASSIGNED = "visit_assigned"
UPDATED = "opportunity_updated"
INSTALLED = "visit_installed"
CLOSED = "opportunity_closed"
OFFER_SENT = "offer_sent"
KINDS = [CREATED, BOOKED, ASSIGNED, UPDATED, INSTALLED, CLOSED, OFFER_SENT]


@dataclass(frozen=True)
class FunnelRules:
    # Funnel stages by precedence: the first one present wins, else CREATED.
    status_precedence: tuple = (
        (INSTALLED, "INSTALLED"),
        (OFFER_SENT, "OFFERSENT"),
        (CLOSED, "CLOSED"),
        (ASSIGNED, "ASSIGNED"),
        (BOOKED, "BOOKED"),
        (UPDATED, "UPDATED"),
    )
    default_status: str = "CREATED"
    zone: str = "Europe/Madrid"
    # ACD descriptions that mark the alliance business-line group.
    grupo_ln_acds: tuple = ("OFFLINE SEGUROS", "ALIANZAS RETAIL")


@dataclass(frozen=True)
class CostCentreRules:
    # Placeholder cost centres that are replaced by the last real one.
    placeholders: tuple = ("89", "892")
    always_resolved: str = "89"
    resolved_with_flag: str = "892"
    telesales_owner: str = "TLVANU"
    merge_reason: str = "%Due to Opp%"


@dataclass(frozen=True)
class CampaignRules:
    # Profile campaign names that never count as a creating campaign.
    excluded_names: tuple = ("", "SP_PbkCalls", "SP_RunScript", "SP_AsignMkt",
                             "SP_AsignManager", "SP_AsignOthers")
    excluded_patterns: tuple = ("SP_TC%", "SP_TS%")
    referral_marker: str = "%REFERIDO%"
    excluded_agent_line: str = "866"
    unidentified: str = "No Identificado"


@dataclass(frozen=True)
class LeadRules:
    by_origin: str = "SEGUN ORIGEN"
    recall_pattern: str = "%RELL%"
    contact_centre_line: str = "Contact Center"
    barred_contact_centre_campaigns: tuple = ("SP_AsignMkt",)
    abandoned_campaign: str = "SP_RcvAbandoned"
    # ACD ids whose leads never qualify.
    excluded_acd_ids: tuple = (26, 117, 504, 532, 600)
    # Prospect ACD codes skipped by the easy-code rule.
    rule1_excluded_acd_codes: tuple = ("-900", "66188", "66419", "60051", "66988")
    # ACD ids skipped by the prospect-id rule when the origin is blank.
    rule2_excluded_blank_origin_acd_ids: tuple = (21, 26, 132, 10)
    scripted_campaign: str = "SP_RunScript"
    lookback_days: int = 100
    min_creation_year: int = 2017
    web_form_scale: int = 10_000_000_000_000


@dataclass(frozen=True)
class SnapshotRules:
    acd_marker: str = "%RESTD%"
    void_reasons: tuple = ("Error / Equivocacion", "Duplicado", "Anulada por Gerente",
                           "Anulada por Telemarketing")
    installed_reason: str = "Instalada"
    # ACD codes excluded from creation reporting.
    excluded_acd_codes: tuple = (
        "66189", "66245", "61936", "66401", "66131", "66133", "66134", "66166", "66152",
        "66109", "66186", "66100", "OFFLINE TE", "OFFLINE AL", "OFFLINE SG", "OFFLINE PL",
        "MAPFRE OFF", "66060", "63926", "66330", "AliJupiter", "48153")
    excluded_acd_name_pattern: str = "%TELEC%"
    excluded_origin_patterns: tuple = ("%CAIXA%", "%MAPFRE%")
    excluded_origin: str = "VISITA TMK ANDORRA"
    excluded_owner_patterns: tuple = ("%CAIXA%", "%RAINBO%")
    excluded_owner: str = "CENRBE"
    excluded_cost_centres: tuple = ("78", "92", "920", "952", "98")
    guarded_cost_centres: tuple = ("892", "895")
    guard_owners: tuple = ("TLVANU", "TLVCKO")
    community_pattern: str = "%COMUNIDAD%"
    min_valid_year: int = 1980


FUNNEL = FunnelRules()
COST_CENTRE = CostCentreRules()
CAMPAIGN = CampaignRules()
LEADS = LeadRules()
SNAPSHOT = SnapshotRules()
