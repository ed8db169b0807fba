-- Each distinct raw prospect-id text, its parsed id and message count.
select number_integration_id as raw_id,
       try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as id_prospect,
       count(*) as n_events
from crm_events group by number_integration_id
