WITH trips AS {{shared/topic_trips}} SELECT * FROM {{shared/located}}
