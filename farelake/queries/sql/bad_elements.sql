SELECT batch_id, pos, kind FROM {{shared/elements}} WHERE kind IN ('no_key', 'not_an_object')
