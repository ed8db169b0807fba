-- JSON fields of each distinct message.
select distinct event_id,
       case when json_valid(ownership) then json_extract_string(ownership, '$.ownerUserId') end as owner_user_id,
       case when json_valid(ownership) then json_extract_string(ownership, '$.costCenter') end as cost_center,
       case when json_valid(integrations) then json_extract_string(integrations, '$.altitudeContactProfile.id') end as easy_code,
       case when json_valid(property_data) then json_extract_string(property_data, '$.existingAlarm.currentAlarmSystem') end as current_alarm_system
from crm_events
