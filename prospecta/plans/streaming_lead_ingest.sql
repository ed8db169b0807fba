-- One conformed lead per feed record.
select distinct 'I' as source_table, call_id as record_id, fentradacampana as dh_campaign_entry, bi_campana as campaign_name from inbound_calls
union all
select distinct 'O', call_id, ct_visita, bi_campana from outbound_calls
union all
select distinct '8', call_id, fentradacampana, scampanacreacionprospecto from contact_centre_calls
union all
select distinct 'J', form_id, fentradacampana, descrct from web_forms
