SELECT viewerId, startdate, errorlist, startuperror, cause FROM classified
