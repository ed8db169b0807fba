-- Origin master rows normalised and de-duplicated.
select distinct trim(upper(origen)) as ds_origin, medio as source, medio_cdm as source_cdm,
       clasificacion_submedio as source_subcategory, canal as channel,
       trim(canal_cdm) as channel_cdm, compania as company_name,
       cast(null as varchar) as ds_business_model, ds_tipologia_campana as ds_campaign_type,
       fecha_inicio as dt_start, fecha_fin as dt_end
from origin_master
where origen is not null and canal is not null
