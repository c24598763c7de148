SELECT pay_id, next_seq FROM {{purchase_usage}} WHERE pay_id > 53
