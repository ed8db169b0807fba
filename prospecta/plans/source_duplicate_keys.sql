-- Values repeated where uniqueness is declared.
select 'created_opportunity_number' as test_name, opportunity_number as key_value, count(*) as n_rows
from crm_events where event_kind = 'opportunity_created' and opportunity_number is not null
group by opportunity_number having count(*) > 1
union all
select 'agents_matricula', matricula, count(*) from agents where matricula is not null
group by matricula having count(*) > 1
