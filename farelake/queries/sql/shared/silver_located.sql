WITH trips AS {{shared/silver}} SELECT * FROM {{shared/located}}
