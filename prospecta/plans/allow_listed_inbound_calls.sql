-- Inbound and outbound calls on the marketing allow-list.
select distinct 'I' as source_table, call_id, bi_campana from inbound_calls
where bi_campana in (select altitude from campaign_master where marketing_flag = 1)
union all
select distinct 'O', call_id, bi_campana from outbound_calls
where bi_campana in (select altitude from campaign_master where marketing_flag = 1)
