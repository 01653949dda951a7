SELECT * FROM user_visit_action WHERE action_date BETWEEN '2020-10-01' AND '2020-12-30'
