-- Declared not-null tests on the lifecycle log with their NULL counts.
with tests(event_kind, column_name) as (
    values ('opportunity_created', 'opportunity_number'), ('visit_booked', 'opportunity_number'),
           ('visit_assigned', 'opportunity_number'), ('opportunity_updated', 'opportunity_number'),
           ('visit_installed', 'opportunity_number'), ('opportunity_closed', 'opportunity_number'),
           ('offer_sent', 'opportunity_number'), ('visit_booked', 'number_integration_id'),
           ('visit_assigned', 'number_integration_id'), ('offer_sent', 'number_integration_id'),
           ('visit_installed', 'installation_code')
)
select t.event_kind, t.column_name,
       (select count(*) from crm_events e where e.event_kind = t.event_kind and
            case t.column_name when 'opportunity_number' then e.opportunity_number is null
                               when 'number_integration_id' then e.number_integration_id is null
                               else e.installation_code is null end) as n_null,
       (select count(*) from crm_events e where e.event_kind = t.event_kind and
            case t.column_name when 'opportunity_number' then e.opportunity_number is null
                               when 'number_integration_id' then e.number_integration_id is null
                               else e.installation_code is null end) = 0 as passed
from tests t
