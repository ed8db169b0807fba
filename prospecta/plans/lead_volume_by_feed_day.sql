-- Leads per feed and entry day: distinct records and delivered rows.
with rec as (
    select 'I' as source_table, call_id as record_id, fentradacampana as entry from inbound_calls
    union all select 'O', call_id, ct_visita from outbound_calls
    union all select '8', call_id, fentradacampana from contact_centre_calls
    union all select 'J', form_id, fentradacampana from web_forms
)
select source_table, cast(entry as date) as entry_date, count(distinct record_id) as n_leads, count(*) as n_rows
from rec group by all
