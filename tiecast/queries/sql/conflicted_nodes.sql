SELECT * FROM memberships WHERE n_groups > 1
